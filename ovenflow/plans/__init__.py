"""Layer transforms (bronze, silver, gold), reports, audits and analytical queries."""
