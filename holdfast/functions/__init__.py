"""Column expressions shared by the operators: money, dates, risk rules and CSV fields."""
