SELECT year, bronze_rows, silver_rows FROM cleaning_reconciliation
