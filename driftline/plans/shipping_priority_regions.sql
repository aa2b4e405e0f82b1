-- Shipping-priority rows paired with every region.
SELECT q.l_orderkey, q.revenue, q.o_orderdate, q.o_orderpriority, r.r_regionkey, r.r_name
FROM {{shipping_priority}} q CROSS JOIN region r
