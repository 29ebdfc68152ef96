-- include: merged, match_counts
SELECT * FROM match_counts
