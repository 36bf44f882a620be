"""The settlement mart: daily sales, fees and earnings per restaurant."""
