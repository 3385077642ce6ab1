SELECT row_number() OVER (ORDER BY ratings_count DESC NULLS LAST, author_id) AS rank,
       author_id, name, ratings_count, average_rating, works_count
FROM current_authors QUALIFY rank <= 50
