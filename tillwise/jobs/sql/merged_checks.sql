-- The receipt lines after the feed.
SELECT * FROM checks ANTI JOIN applied_messages USING (transaction_id)
UNION ALL
SELECT * FROM current_feed_lines SEMI JOIN applied_messages USING (transaction_id)
