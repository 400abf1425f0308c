WITH RECURSIVE
@strategy_orders
SELECT ticker,
       CAST(count(*) FILTER (WHERE crossover_positions IN (1, -1)) AS BIGINT) AS crossovers,
       CAST(count(*) FILTER (WHERE gated_positions IN (1, -1)) AS BIGINT) AS after_gate,
       CAST(count(*) FILTER (WHERE gated_positions = 1 AND headline_id IS NOT NULL) AS BIGINT) AS candidates,
       CAST(count(*) FILTER (WHERE gated_positions = 1 AND positions = 0) AS BIGINT) AS vetoed,
       CAST(count(*) FILTER (WHERE positions IN (1, -1)) AS BIGINT) AS after_veto
FROM orders GROUP BY ticker
