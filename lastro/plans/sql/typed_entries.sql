-- Every ledger entry, typed, with the reason why it is invalid or null.
SELECT line_id, user_id, export_file, utc_time AS event_id, {time: utc_time} AS event_time,
       event_time::DATE AS event_date, nullif(account, '') AS account,
       nullif(operation, '') AS operation, nullif(coin, '') AS coin,
       {number: coin_change} AS change, nullif(remark, '') AS remark, coin_change AS change_text,
       CASE WHEN event_time IS NULL THEN 'bad_time'
            WHEN coalesce(account, '') = '' THEN 'no_account'
            WHEN coalesce(coin, '') = '' THEN 'no_coin'
            WHEN change IS NULL THEN 'bad_change' END AS reason
FROM ledger_entries
