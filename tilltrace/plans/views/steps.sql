-- The records whose action the protocol lists.
SELECT r.*, f.flow, f.step FROM records r JOIN flow_steps f USING (action)
