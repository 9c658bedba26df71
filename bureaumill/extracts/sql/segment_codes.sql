-- Per code: its slot in the header's counter, marker, width, family and description.
SELECT *, trim(marker) AS segment_code,
    trim(marker) NOT IN ('FO', 'NR', 'TL', 'FC', 'NT', 'FB') AS is_typed
FROM (VALUES
    (1, ' CA ', 119, 'address', 'current address'),
    (2, ' FA ', 119, 'address', 'former address'),
    (3, ' F2 ', 119, 'address', 'former address'),
    (4, ' AK ', 97, 'name', 'also known as'),
    (5, 'FN ', 97, 'name', 'also known as'),
    (6, 'DT ', 10, 'death', 'death'),
    (7, 'ES ', 126, 'employment', 'current employment situation'),
    (8, ' EF ', 126, 'employment', 'former employment situation'),
    (9, ' E2 ', 126, 'employment', 'former employment situation'),
    (12, ' OI ', 68, 'other_income', 'other income'),
    (13, 'BP ', 143, 'bankruptcy', 'bankruptcy'),
    (14, ' CO ', 177, 'collection', 'collection'),
    (15, 'FM ', 140, 'secured_loan', 'secured loan'),
    (16, 'LI ', 300, 'legal_item', 'legal item'),
    (17, ' FO ', 67, 'foreclosure', 'foreclosure'),
    (18, ' NR ', 20, 'non_responsibility', 'non-responsibility'),
    (19, ' MI ', 200, 'marital_item', 'marital item'),
    (20, ' TL ', 136, 'tax_lien', 'tax lien'),
    (21, ' FC ', 54, 'financial_counselor', 'financial counselor'),
    (22, ' GN ', 280, 'garnishment', 'garnishment'),
    (23, 'TC ', 201, 'trade_check', 'trade check'),
    (24, ' NT ', 93, 'nonmember_trade_check', 'non-member trade check'),
    (25, ' CS ', 134, 'chequing_saving', 'chequing and saving'),
    (26, ' FB ', 72, 'foreign_bureau', 'foreign bureau'),
    (27, ' FI ', 53, 'foreign_bureau', 'foreign bureau inquries'),
    (28, ' LO ', 62, 'local_special_service', 'local or special service'),
    (29, ' IQ ', 63, 'inquries', 'inquries'),
    (30, ' CD ', 428, 'consumer_declaration', 'consumer declaration'),
    (31, ' BS ', 79, 'bureau_score', 'bureau score')
) AS codes(slot, marker, width, family, segment_description)
