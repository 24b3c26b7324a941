"""Column expressions shared by the operators: text, dates, amounts and ids."""
