"""Reading and writing edge lists, matchings and vertex labels."""
