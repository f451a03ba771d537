"""Building, updating and auditing the star schema."""
