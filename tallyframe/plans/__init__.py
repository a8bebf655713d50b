"""Jobs: entity builders, the whole load, analytics over the model and the crawl walk."""
