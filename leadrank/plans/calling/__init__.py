"""Call list generation, delivery and reporting."""
