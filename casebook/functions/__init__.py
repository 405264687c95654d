"""Column functions: skill lists, code names, nicknames, seeded hashing."""
