"""Column expressions shared by the analyses: genres, titles, ratings, text and CSV lines."""
