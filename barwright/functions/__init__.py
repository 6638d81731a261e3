"""Column expressions for file names, dates, symbols, numbers and indicators, plus ticker list parsing."""
