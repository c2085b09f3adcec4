"""Column expressions: name and address rules, phone shapes, code maps and date parsing."""
