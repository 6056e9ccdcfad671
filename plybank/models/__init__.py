"""Models trained on the game bank: prediction, imputation, clustering and anomaly detection."""
