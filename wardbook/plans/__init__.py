"""Base tables for all downstream queries: cleaned tables, the wide table and bill facts."""
