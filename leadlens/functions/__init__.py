"""Column expressions shared by the reports: classifiers, rules, rounding, text, dates, labels."""
