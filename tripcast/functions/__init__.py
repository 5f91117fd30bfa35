"""Column expressions shared by the jobs: barcodes, days, quantities, hashing."""
