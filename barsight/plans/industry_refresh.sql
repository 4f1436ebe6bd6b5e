WITH {listing}, {industries}
SELECT symbol, industry FROM industries
