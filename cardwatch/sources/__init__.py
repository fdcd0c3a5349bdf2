"""Sources: input tables, landed feed files (manifest, delimited text, workbooks)."""
