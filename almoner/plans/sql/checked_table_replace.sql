-- Each batch of exported gifts, and the content of the last sound batch up to it.
-- uses: load_gift
WITH batches AS (
    SELECT batch_no, count(*) AS records, count(*) - count(gift_id) AS bad_records,
           bad_records = 0 AS replaced, ifnull(sum(gift_amount), 0) AS amount
    FROM crm_export LEFT JOIN load_gift USING (record_id)
    WHERE target_table = 'gift'
    GROUP BY batch_no
)
SELECT offered.* EXCLUDE (amount), ifnull(kept.records, 0) AS table_rows,
       ifnull(kept.amount, 0)::DECIMAL(25, 2) AS table_amount
FROM batches AS offered
ASOF LEFT JOIN (SELECT * FROM batches WHERE replaced) AS kept ON offered.batch_no >= kept.batch_no
