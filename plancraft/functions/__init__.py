"""Column expressions shared by the operators: money, codes, text parsing and documents."""
