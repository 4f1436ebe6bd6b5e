WITH {listing}
SELECT * FROM listing
