-- Compares every ticket that people answered with every ticket of the bot.
WITH said AS (SELECT ticket_id, i, list_sort(list_distinct(regexp_extract_all(lower(messages[i].body), '[\p{L}\p{M}\p{Nd}]+'))) AS words
              FROM support_tickets, unnest(range(1, len(messages) + 1)) AS r(i) WHERE messages[i].sender = 'customer'),
q AS (SELECT DISTINCT ON (ticket_id) ticket_id, words FROM said WHERE len(words) > 0 ORDER BY ticket_id, i),
t AS (SELECT * FROM support_tickets JOIN q USING (ticket_id)),
bots AS (SELECT words, min(ticket_id) AS ticket_id FROM t WHERE resolved_by = 'bot' GROUP BY words),
asked AS (SELECT DISTINCT words FROM t WHERE resolved_by = 'human'),
pairs AS (SELECT a.words, b.ticket_id, len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity FROM asked a, bots b),
best AS (SELECT DISTINCT ON (words) words, similarity, ticket_id AS bot_ticket_id FROM pairs WHERE similarity >= 0.5 ORDER BY words, similarity DESC, ticket_id),
told AS (SELECT ticket_id, similarity, bot_ticket_id, coalesce(related_order_id IN (SELECT order_id FROM shop_orders), FALSE)
         OR coalesce(related_product_id IN (SELECT product_id FROM product_variants), FALSE) AS has_data
         FROM t LEFT JOIN best USING (words) WHERE resolved_by = 'human')
SELECT *, similarity IS NOT NULL AND has_data AS bot_ready FROM told
