"""Rating, forecasting and clustering models fitted to the season's results."""
