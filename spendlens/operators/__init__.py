"""Pure DataFrame transformations. They take the current time as an argument and never write to tables."""
