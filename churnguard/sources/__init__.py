"""Reading and writing tables: extracts, CSV files, versioned datasets and the model registry."""
