"""End-to-end batch jobs: preparation of the raw feeds and the itinerary reports."""
