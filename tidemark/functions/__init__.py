"""Column builders: parsing, time conversion, text splitting, grading and hashing."""
