-- The word-message table, unchanged.
SELECT * FROM word_messages
