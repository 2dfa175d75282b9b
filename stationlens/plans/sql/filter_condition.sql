SELECT * FROM readings WHERE description = 'sky is clear'
