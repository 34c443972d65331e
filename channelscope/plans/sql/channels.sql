-- The five channels in tie-break order, with each source's spelling and the published label.
SELECT * FROM (VALUES
    (1, 'e_commerce', 'E Commerce', 'E-commerce', 'E-commerce_Channel'),
    (2, 'general_trade', 'General Trade', 'General Trade', 'General_Trade'),
    (3, 'horeca', 'HoReCa', 'HoReCa', 'HoReCa'),
    (4, 'modern_trade', 'Modern Trade', 'Modern Trade', 'Modern_Trade'),
    (5, 'q_commerce', 'Q Commerce', 'Q-commerce', 'Q_Commerce')
) AS listed(channel_no, channel_key, retail_name, consumer_name, channel_label)
