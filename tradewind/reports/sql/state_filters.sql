-- The settings of the state filter that select each state code found in the fact.
SELECT sg_uf AS sg_uf_ncm, sg_uf AS state_filter FROM d_state
UNION
SELECT sg_uf_ncm, NULL FROM f_trading
