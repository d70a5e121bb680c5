"""Column expressions shared by the models: keys, money, dates, hashing, CSV text."""
