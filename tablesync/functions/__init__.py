"""Column expressions: hourly windows, staging labels and typed bound parsing."""
