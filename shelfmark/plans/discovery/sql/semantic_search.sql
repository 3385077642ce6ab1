SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY cosine DESC, book_id) AS rank, book_id, cosine
FROM (SELECT s.search_id, b.book_id, round(list_cosine_similarity(s.vector, b.vector), 6) AS cosine
      FROM usable_embeddings s JOIN usable_embeddings b ON s.search_id IS NOT NULL AND b.book_id IS NOT NULL)
QUALIFY rank <= 10
