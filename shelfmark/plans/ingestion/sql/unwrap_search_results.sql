SELECT response_id, hit_idx, search_query,
       coalesce(json_type(hit, '$.best_book') = 'OBJECT', false) AS has_book,
       hit ->> '$.best_book.id' AS book_id, hit ->> '$.best_book.title' AS title,
       fetched_at AS ingestion_timestamp, 'catalog_api' AS source
FROM (SELECT *, generate_subscripts(hits, 1) - 1 AS hit_idx, unnest(hits) AS hit
      FROM (SELECT *, json_extract(document, '$.search.results[*]') AS hits
            FROM parsed_responses WHERE endpoint = 'search'))
