-- Every distinct word record once.
SELECT DISTINCT * FROM word_messages
