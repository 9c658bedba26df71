"""Customer, portfolio, score and link analytics on parsed credit reports."""
