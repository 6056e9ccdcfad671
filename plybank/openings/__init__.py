"""Opening analysis: book names and ECO codes, results, trends, repertoires and the move tree."""
