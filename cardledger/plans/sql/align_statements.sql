SELECT
    arquivo,
    coalesce(string_split(cabecalho, ';') = ['Data de Compra', 'Nome no Cartão', 'Final do Cartão', 'Categoria', 'Descrição', 'Parcela', 'Valor (em US$)', 'Cotação (em R$)', 'Valor (em R$)'], false) AS ordem_padrao,
    coalesce(list_sort(string_split(cabecalho, ';')) = list_sort(['Data de Compra', 'Nome no Cartão', 'Final do Cartão', 'Categoria', 'Descrição', 'Parcela', 'Valor (em US$)', 'Cotação (em R$)', 'Valor (em R$)']), false) AS cabecalho_valido
FROM fatura_arquivos
