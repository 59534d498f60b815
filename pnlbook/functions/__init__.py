"""Column expressions for the business rules shared by all reports."""
