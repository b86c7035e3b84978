"""Reading and writing tables, and reading deliveries (text lines, workbooks)."""
