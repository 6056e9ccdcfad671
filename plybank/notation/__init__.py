"""Chess notation parsing and analysis: PGN tags, move lists, clock comments and final positions."""
