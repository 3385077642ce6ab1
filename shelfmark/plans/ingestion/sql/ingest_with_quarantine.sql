SELECT response_id, record_idx, entity, run_ts::DATE AS ingestion_date,
       if(errors = 0, 'bronze', 'quarantine') AS destination, reasons
FROM checked_records
