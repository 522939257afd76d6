-- Every pair of a weight rule and a blocklist entry.
SELECT r.rule_key, r.weight, b.blocked_word, b.listed_at FROM weight_rules r CROSS JOIN blocklist b
