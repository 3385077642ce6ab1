SELECT id AS author_id,
       trim(scalar['name'], ' ') AS name,
       regexp_replace(scalar['about'], '[\r\n\t]+', ' ', 'g') AS about,
       try_cast(regexp_extract(scalar['born_at'], '^\d{4}-\d\d-\d\d$') AS DATE) AS born_at,
       trim(scalar['hometown'], ' ') AS hometown,
       scalar['image_url'] AS image_url,
       try_cast(trunc(number['works_count']) AS INT) AS works_count,
       if(isfinite(number['average_rating']), number['average_rating'], NULL) AS average_rating,
       try_cast(trunc(number['ratings_count']) AS BIGINT) AS ratings_count,
       instant['ingestion_timestamp'] AS ingestion_timestamp,
       ingestion_date
FROM daily_elements WHERE entity = 'authors'
