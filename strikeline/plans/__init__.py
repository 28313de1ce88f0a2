"""Core query plans that transform raw tables into prepared quotes, analytics and daily closing quotes."""
