SELECT * FROM readings WHERE temperature BETWEEN 173.15 AND 373.15
