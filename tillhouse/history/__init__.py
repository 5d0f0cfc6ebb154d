"""History layer: typed tables with the latest accepted record for each customer, product, store and order."""
