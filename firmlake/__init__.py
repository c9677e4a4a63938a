"""A bronze/silver/gold data lake for a monthly registry of companies and their partners."""
