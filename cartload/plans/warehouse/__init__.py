"""Jobs that build, refresh and serve the star schema in the data lake."""
