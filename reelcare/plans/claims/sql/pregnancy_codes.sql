-- ICD-10 codes for obesity and bariatric surgery that complicate a pregnancy.
SELECT unnest([
    'O99.210', 'O99.211', 'O99.212', 'O99.213', 'O99.214', 'O99.215',
    'O99.840', 'O99.841', 'O99.842', 'O99.843', 'O99.844', 'O99.845'
]) AS code
