WITH imported AS ({{import_json_records}}), accepted AS (
    SELECT batch_id FROM imported
    WHERE batch_id IN (SELECT batch_id FROM ({{check_required_columns}}) WHERE verdict = 'passed')
    GROUP BY batch_id
    HAVING {{batch_verdict}} = 'passed' AND NOT bool_or({{bar_is_unstorable}})
), closes AS (
    SELECT batch_id AS batch, ticker, date, close FROM imported SEMI JOIN accepted USING (batch_id)
), storable AS (
    SELECT * FROM ({{series_metrics}})
    QUALIFY NOT bool_or({{metric_is_unstorable}}) OVER (PARTITION BY batch)
)
SELECT date, ticker, batch AS batch_id, {{stored_prices}}, {{stored_ratios}}
FROM storable
QUALIFY batch = max(batch) OVER (PARTITION BY date, ticker)
