"""Reports on the star schema: detail and summary views, masked views for analysts, and sales analytics."""
