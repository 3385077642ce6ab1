-- Book and search embeddings that have a direction.
SELECT book_id, search_id, embedding::DOUBLE[] AS vector
FROM (SELECT * FROM book_vectors
      UNION ALL BY NAME SELECT search_id, embedding FROM saved_searches WHERE kind = 'semantic')
WHERE len(embedding) = 32
  AND len([x FOR x IN embedding IF isfinite(x)]) = 32
  AND len([x FOR x IN embedding IF x != 0]) > 0
