-- Each distinct purchase line once.
SELECT DISTINCT * FROM buys_details
