"""Customer food-preference survey: rankings, counts, recommendations."""
