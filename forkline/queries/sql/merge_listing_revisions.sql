SELECT * FROM revised_listings
