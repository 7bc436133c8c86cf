"""DataFrame -> DataFrame operators the reports and analyses are built from."""
