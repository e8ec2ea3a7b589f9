SELECT unnest(range(1, 13)) AS month, unnest([
    'janvier', 'février', 'mars', 'avril', 'mai', 'juin',
    'juillet', 'août', 'septembre', 'octobre', 'novembre', 'décembre'
]) AS month_name
