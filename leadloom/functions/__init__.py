"""Column expressions for text, domains, email addresses, HTML, robots.txt, names and messages."""
