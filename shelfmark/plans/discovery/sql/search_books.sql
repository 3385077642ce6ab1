WITH requests AS (
    SELECT search_id, term, if(page >= 1, page, 1)::BIGINT AS page, if(per_page >= 1, per_page, 20) AS size
    FROM saved_searches WHERE kind = 'title' AND trim(term, ' ') != ''
)
SELECT search_id, term AS search_query,
       row_number() OVER (PARTITION BY search_id ORDER BY ratings_count DESC NULLS LAST, book_id) AS rank,
       book_id, title, ratings_count
FROM requests JOIN current_books ON contains(lower(title), lower(trim(term, ' ')))
QUALIFY rank > (page - 1) * size AND rank <= page * size
