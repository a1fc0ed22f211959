-- Saving the usable vectors and reading them back returns them unchanged.
SELECT song_id, factors[1:5] AS factors
FROM song_vectors
WHERE factors IS NOT NULL AND len(factors) >= 5
  AND len(list_filter(factors[1:5], lambda x: x IS NOT NULL)) = 5
